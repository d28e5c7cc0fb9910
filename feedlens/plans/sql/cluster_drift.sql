WITH dates AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT run_date FROM cluster_runs)
),
members AS (SELECT DISTINCT run_date, user_id, cluster FROM cluster_runs),
later AS (SELECT * FROM members JOIN dates USING (run_date) WHERE previous_date IS NOT NULL),
earlier AS (
    SELECT d.run_date, d.previous_date, m.user_id, m.cluster
    FROM dates d JOIN members m ON m.run_date = d.previous_date
),
moves AS (
    SELECT coalesce(l.run_date, e.run_date) AS run_date, coalesce(l.previous_date, e.previous_date) AS previous_date,
           e.cluster AS from_cluster, l.cluster AS to_cluster, count(*)::BIGINT AS authors
    FROM later l FULL JOIN earlier e ON l.run_date = e.run_date AND l.user_id = e.user_id
    GROUP BY ALL
)
SELECT *, CASE WHEN from_cluster IS NOT NULL
               THEN authors / sum(authors) OVER (PARTITION BY run_date, from_cluster) END AS share
FROM moves
