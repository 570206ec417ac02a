WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT property_id, owner_name FROM rental_properties WHERE owner_name <> ''
    UNION SELECT property_id, owner_name FROM {{sound_close_records}} WHERE owner_name <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.owner_name, b.owner_name AS other FROM pairs a JOIN pairs b USING (property_id)
), reached AS (
    SELECT DISTINCT owner_name, owner_name AS origin FROM pairs
    UNION
    SELECT other, origin FROM reached JOIN links USING (owner_name) WHERE origin < other
), members AS (
    SELECT owner_name, min(origin) AS group_name FROM reached GROUP BY owner_name
), groups AS (
    SELECT group_name, count(DISTINCT owner_name) AS group_size, count(DISTINCT property_id) AS group_properties
    FROM members JOIN pairs USING (owner_name)
    GROUP BY group_name
)
SELECT * FROM members JOIN groups USING (group_name)
