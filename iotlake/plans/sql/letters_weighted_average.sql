-- Global mean of num weighted by the task index.
WITH typed AS (
    SELECT CASE WHEN regexp_full_match(num, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(num) AS DOUBLE) END AS v,
           CASE WHEN regexp_full_match(tasknum, '-?[0-9]+') THEN TRY_CAST(tasknum AS BIGINT) END AS w
    FROM task_letters
)
SELECT CASE WHEN sum(w) FILTER (WHERE v IS NOT NULL AND w IS NOT NULL) <> 0
            THEN sum(v * w) FILTER (WHERE v IS NOT NULL AND w IS NOT NULL)
                 / sum(w) FILTER (WHERE v IS NOT NULL AND w IS NOT NULL) END AS avgvalue
FROM typed
