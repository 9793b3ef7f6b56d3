SELECT domain, url, cnt_tagloads FROM (
    SELECT domain, url, cnt_tagloads,
           row_number() OVER (PARTITION BY domain ORDER BY cnt_tagloads DESC, url ASC NULLS LAST) AS rn
    FROM (SELECT domain, url, count(*) AS cnt_tagloads FROM tag_loads GROUP BY domain, url))
WHERE rn <= 5
