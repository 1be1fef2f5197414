SELECT * EXCLUDE (avg_ticket) FROM rfm_ticket_features
