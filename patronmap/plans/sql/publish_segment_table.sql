SELECT * EXCLUDE (score, segment) REPLACE (is_champion::INT AS is_champion) FROM segmented_customers
