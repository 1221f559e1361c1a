SELECT message_id, count(*) AS deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       first(delivery_id ORDER BY received_at, delivery_id) AS first_delivery_id,
       first(context['crawl_id'] ORDER BY received_at, delivery_id) AS crawl_id
FROM decoded
WHERE message_id <> ''
GROUP BY message_id
