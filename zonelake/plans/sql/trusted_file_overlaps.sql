WITH ids AS (SELECT object_key, ID FROM typed_accidents WHERE is_latest AND ID IS NOT NULL)
SELECT object_key, count(DISTINCT ID) AS accidents, count(*) - accidents AS repeated_rows,
       count(DISTINCT ID) FILTER (files > 1) AS in_other_files
FROM ids JOIN (SELECT ID, count(DISTINCT object_key) AS files FROM ids GROUP BY ID) USING (ID)
GROUP BY object_key
