-- White space, built from code points. The capital I with a dot becomes two characters in lower case.
WITH k AS (
    SELECT chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(8232) || chr(8233) AS ws
),
listed AS (
    SELECT DISTINCT clustering_id, cluster, lower(replace(trim(topic.label, k.ws), chr(304), 'i' || chr(775))) AS label
    FROM (SELECT clustering_id, cluster, unnest(topics) AS topic FROM label_runs) CROSS JOIN k
    WHERE trim(topic.label, k.ws) <> ''
),
pieces AS (
    SELECT label, list_distinct([substring(' ' || label || ' ', i, 3) FOR i IN range(1, length(label) + 1)]) AS p
    FROM (SELECT DISTINCT label FROM listed)
),
near AS (
    SELECT a.label, b.label AS near
    FROM pieces a JOIN pieces b
      ON 5 * len(list_intersect(a.p, b.p)) >= 3 * (len(a.p) + len(b.p) - len(list_intersect(a.p, b.p)))
)
SELECT n.label, count(DISTINCT near) - 1 AS near_labels,
       count(DISTINCT (clustering_id, cluster)) FILTER (near = n.label) AS clusters,
       count(DISTINCT (clustering_id, cluster)) AS clusters_together
FROM near n JOIN listed l ON l.label = near
GROUP BY n.label
