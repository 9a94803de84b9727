WITH RECURSIVE links(near, far) AS (
    SELECT sender, receiver FROM transfer_pairs UNION SELECT receiver, sender FROM transfer_pairs
), reach(hospital_id, reached) AS (
    SELECT hospital_id, hospital_id FROM hospitals
    UNION
    SELECT hospital_id, far FROM reach JOIN links ON near = reached
)
SELECT
    hospital_id,
    min(reached) AS network_id,
    count(*) AS network_size,
    (SELECT count(*) FROM links WHERE near = hospital_id) AS partners
FROM reach
GROUP BY hospital_id
