WITH RECURSIVE taken AS (
    SELECT DISTINCT user_id, track
    FROM {usable_events} JOIN tracks USING (track_id) JOIN track_names USING (name_id)
    WHERE track IS NOT NULL
),
items AS (
    SELECT *, count(DISTINCT user_id) OVER () AS baskets, count(*) OVER (PARTITION BY track) AS takers FROM taken
),
sets(user_id, track_set, users, baskets, by_chance) AS (
    SELECT user_id, [track], takers, baskets, takers / baskets FROM items
    UNION ALL
    SELECT user_id, track_set || [track], count(*) OVER (PARTITION BY track_set, track), s.baskets,
        by_chance * takers / s.baskets
    FROM sets s JOIN items USING (user_id)
    WHERE track > track_set[-1] AND users >= 2 AND 500 * users >= s.baskets
)
SELECT DISTINCT track_set, len(track_set)::INT AS set_size, users, users / baskets AS support,
    users / baskets / by_chance AS lift
FROM sets
WHERE len(track_set) >= 2 AND users >= 2 AND 500 * users >= baskets
