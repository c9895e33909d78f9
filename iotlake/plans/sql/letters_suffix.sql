-- Letters with the marker appended; NULL is written as null.
SELECT charas, coalesce(charas, 'null') || '--@#--' AS suffixed FROM task_letters
