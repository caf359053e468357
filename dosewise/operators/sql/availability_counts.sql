SELECT l."desc", count(*) AS count
FROM availability a
JOIN (SELECT DISTINCT cd, "desc" FROM lookups WHERE lookup = 'AVAILABILITY_RESTRICTION') l ON l.cd = a.avail_restrictcd
GROUP BY l."desc"
