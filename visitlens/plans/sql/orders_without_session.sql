-- Orders whose session id is NULL or unknown.
SELECT DISTINCT o.order_id, o.website_session_id, o.created_at, o.price_usd
FROM web_orders o
LEFT JOIN website_sessions s ON s.website_session_id = o.website_session_id
WHERE s.website_session_id IS NULL
