-- Client menu line per people row.
-- DuckDB over the tables registered as views under their own names.
SELECT PersonID, EmailAddress,
       coalesce(CAST(FullName AS VARCHAR), 'null') || ' AKA "' || coalesce(CAST(PreferredName AS VARCHAR), 'null') || '", ' || coalesce(CAST(Gender AS VARCHAR), 'null')
         || '. eMail address: ' || coalesce(CAST(EmailAddress AS VARCHAR), 'null') AS client_label
FROM people
