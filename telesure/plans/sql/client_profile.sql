-- Profile of the smallest repeated PersonID (else the smallest PersonID).
-- DuckDB over the tables registered as views under their own names.
WITH pid AS (
  SELECT coalesce((SELECT min(PersonID) FROM (SELECT PersonID FROM people GROUP BY PersonID HAVING count(*) > 1)),
                  (SELECT min(PersonID) FROM people)) AS id)
SELECT PersonID, FullName, PreferredName, Gender, EmailAddress
FROM people WHERE PersonID = (SELECT id FROM pid)
QUALIFY row_number() OVER (PARTITION BY PersonID ORDER BY FullName NULLS LAST, EmailAddress NULLS LAST, PreferredName NULLS LAST, Gender NULLS LAST, DateOfBirth NULLS LAST, PhoneNumber NULLS LAST, FaxNumber NULLS LAST, Photo NULLS LAST) = 1
