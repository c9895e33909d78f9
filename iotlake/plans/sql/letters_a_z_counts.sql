-- Non-null numbers and distinct task indexes for letters A and Z.
SELECT charas, count(num) AS num_count, count(DISTINCT tasknum) AS tasknum_distinct
FROM task_letters WHERE charas IN ('A', 'Z') GROUP BY charas
