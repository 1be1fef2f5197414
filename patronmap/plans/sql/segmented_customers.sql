SELECT customer.*, score, segment, position = 0 AS is_champion
FROM labelled_customers customer JOIN segment_ranking USING (cluster)
