-- The numbered points of every polygon that is complete and whose rings are closed.
WITH compact AS (
    SELECT site_id, regexp_replace(upper(geometry_wkt), '\s*([(),])\s*|^\s+', '\1', 'g') AS text
    FROM sites
), reduced AS (
    -- Points become p, lists of points r and lists of rings g.
    SELECT *, text
        .regexp_replace('[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?\s+[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?', 'p', 'g')
        .regexp_replace('\(p(,p){3,}\)', 'r', 'g')
        .regexp_replace('\(r(,r)*\)', 'g', 'g') AS outline
    FROM compact
), pieces AS (
    SELECT site_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT site_id, string_split(ltrim(text, 'MULTIPOLYGON'), ')),') AS parts FROM reduced
          WHERE regexp_full_match(outline, 'POLYGONg|MULTIPOLYGON\(g(,g)*\)'))
), rings AS (
    SELECT site_id, piece_no, unnest(parts) AS ring, generate_subscripts(parts, 1) AS ring_no
    FROM (SELECT *, string_split(piece, '),') AS parts FROM pieces)
), pairs AS (
    SELECT site_id, piece_no, ring_no, regexp_split_to_array(unnest(parts), '\s+') AS pair,
           generate_subscripts(parts, 1) AS point_no
    FROM (SELECT *, string_split(trim(ring, '()'), ',') AS parts FROM rings)
), points AS (
    SELECT * EXCLUDE (pair), pair[1]::DOUBLE AS x, pair[2]::DOUBLE AS y FROM pairs
)
SELECT *
FROM points
WHERE site_id NOT IN (
    SELECT site_id FROM points
    GROUP BY site_id, piece_no, ring_no
    HAVING arg_min([x, y], point_no) <> arg_max([x, y], point_no) OR bool_or(isinf(x) OR isinf(y))
)
