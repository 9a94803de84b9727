-- The batches that aren't applied, when tables are loaded in turn and when each is loaded alone.
-- A batch goes for its own faulty cells, for a key that only unapplied batches deliver, or, in
-- turn, for an earlier table of its day.
WITH links AS (SELECT *, unnest([true, false]) AS in_turn FROM unstored_links),
faulty AS (
    SELECT DISTINCT unnest([true, false]) AS in_turn, table_name, batch_date
    FROM (
        SELECT table_name, batch_date FROM ill_formed_cells
        UNION SELECT 'patients', batch_date FROM check_value_rules
    )
), up_to_patients AS (
    SELECT * FROM faulty WHERE table_name IN ('hospitals', 'patients')
    UNION SELECT true, 'patients', batch_date FROM faulty WHERE table_name = 'hospitals'
), up_to_admissions AS (
    SELECT * FROM up_to_patients
    UNION SELECT * FROM faulty WHERE table_name = 'admissions'
    UNION SELECT true, 'admissions', batch_date FROM up_to_patients WHERE in_turn
    UNION SELECT in_turn, table_name, batch_date FROM links l
    WHERE table_name = 'admissions' AND len(delivered_on) = (
        SELECT count(*) FROM up_to_patients r
        WHERE (r.in_turn, r.table_name) = (l.in_turn, l.keyed_table)
            AND r.batch_date IN l.delivered_on
    )
), on_their_own AS (
    SELECT * FROM up_to_admissions
    UNION SELECT * FROM faulty
    UNION SELECT in_turn, table_name, batch_date FROM links l
    WHERE len(delivered_on) = (
        SELECT count(*) FROM up_to_admissions r
        WHERE (r.in_turn, r.table_name) = (l.in_turn, l.keyed_table)
            AND r.batch_date IN l.delivered_on
    )
)
SELECT * FROM on_their_own
UNION SELECT true, 'diagnoses', batch_date FROM up_to_admissions WHERE in_turn
UNION SELECT true, 'medicare_costs', batch_date FROM on_their_own WHERE in_turn
