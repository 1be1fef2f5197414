SELECT customer_id, segment, is_champion, if(is_champion, 'Sim', 'Não') AS is_member FROM segmented_customers
