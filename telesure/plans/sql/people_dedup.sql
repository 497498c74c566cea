-- Client registry reduced to one row per PersonID.
-- DuckDB over the tables registered as views under their own names.
SELECT PersonID, FullName, PreferredName, Gender, DateOfBirth, PhoneNumber, FaxNumber, EmailAddress, Photo
FROM people
QUALIFY row_number() OVER (PARTITION BY PersonID ORDER BY FullName NULLS LAST, EmailAddress NULLS LAST, PreferredName NULLS LAST, Gender NULLS LAST, DateOfBirth NULLS LAST, PhoneNumber NULLS LAST, FaxNumber NULLS LAST, Photo NULLS LAST) = 1
