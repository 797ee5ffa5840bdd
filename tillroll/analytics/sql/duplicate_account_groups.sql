WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS contact
    FROM customers
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') FROM customers
), stars AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY kind, contact) AS b
    FROM contacts WHERE contact <> ''
), links AS (
    SELECT a, b FROM stars UNION SELECT b, a FROM stars
), reach(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT origin, b FROM reach JOIN links ON a = customer_id WHERE b > origin
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reach GROUP BY ALL)
