WITH ranges AS (
    SELECT *, coalesce(ap = 'X' AND proj IS NOT NULL, false) AS permits
    FROM posting_rules
    WHERE gl_from <= gl_to
)
SELECT DISTINCT p.firm, p.gl_from AS permit_from, p.gl_to AS permit_to,
       r.gl_from AS refuse_from, r.gl_to AS refuse_to,
       greatest(p.gl_from, r.gl_from) AS overlap_from, least(p.gl_to, r.gl_to) AS overlap_to
FROM ranges p
JOIN ranges r ON r.firm = p.firm AND r.gl_from <= p.gl_to AND p.gl_from <= r.gl_to
WHERE p.permits AND NOT r.permits
