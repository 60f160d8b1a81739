-- needs: delay_features
-- Balanced class weights of the lateness labels.
SELECT is_late, count(*) AS rows, (SELECT count(*) FROM delay_features)::DOUBLE / ((SELECT count(DISTINCT is_late) FROM delay_features) * count(*)) AS weight
FROM delay_features GROUP BY is_late
