WITH cells AS (
    SELECT *, sum(n_flights) OVER (PARTITION BY predicted) AS n_predicted,
           (sum(n_flights) OVER (PARTITION BY actual))::BIGINT AS support,
           coalesce(sum(n_flights) FILTER (actual = predicted) OVER () / nullif(sum(n_flights) OVER (), 0), 0) AS accuracy
    FROM delay_confusion_matrix
), classes AS (
    SELECT actual::VARCHAR AS label, coalesce(n_flights / nullif(n_predicted, 0), 0) AS "precision",
           coalesce(n_flights / nullif(support, 0), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support, accuracy
    FROM cells
    WHERE actual = predicted
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(COLUMNS('precision|recall|f1')), sum(support)::BIGINT, max(accuracy) FROM classes
UNION ALL
SELECT 'weighted avg', coalesce(sum(COLUMNS('precision|recall|f1') * support) / nullif(sum(support), 0), 0),
       sum(support)::BIGINT, max(accuracy)
FROM classes
