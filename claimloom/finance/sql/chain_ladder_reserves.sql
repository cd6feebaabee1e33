-- uses: paid_development_triangle
WITH triangle AS (FROM paid_development_triangle)
SELECT * FROM (${projected_triangle})
