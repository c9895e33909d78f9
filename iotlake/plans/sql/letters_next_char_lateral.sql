-- First character of each letter followed by the next code point.
SELECT charas, substring(charas, 1, 1) || chr(unicode(substring(charas, 1, 1)) + 1) AS newStr
FROM task_letters WHERE length(charas) > 0
