WITH names AS (
    SELECT user_id, list_transform(
        [first_name, last_name, preferred_name, ifnull(nullif(preferred_name, '---'), first_name)],
        lambda name: coalesce(upper(substr(name, 1, 1)) || lower(substr(name, 2)), '---')
    ) AS printed
    FROM users
)
SELECT user_id, printed[1] || ' ' || printed[2] AS full_name, printed[2] AS printed_last_name,
    printed[3] AS printed_preferred_name, printed[4] AS display_name
FROM names
