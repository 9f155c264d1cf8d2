-- uses: latest_channel_ref
WITH sources AS (
    SELECT ngrs_flag, upstream_name, count(*) AS row_count,
           coalesce(ngrs_flag, '') IN ('MKIOS', 'NM', 'M', '', 'NA', 'N/A') AS from_dealers
    FROM recharges
    GROUP BY ngrs_flag, upstream_name
), routed AS (
    SELECT *, CASE
        WHEN ngrs_flag IN ('URP', 'NU', 'U') THEN 'partner'
        WHEN NOT from_dealers OR upstream_name IS NULL THEN 'unknown'
        WHEN contains(upstream_name, 'FINNETADOL') THEN 'finnet'
        WHEN contains(upstream_name, 'KISELADOL') THEN 'kisel'
        WHEN contains(upstream_name, 'ADOL') THEN 'online'
        ELSE 'outlet' END AS route
    FROM sources
), defaults (route, kind, category, name) AS (
    VALUES ('partner', 'OTHERS', 'OTHERS', 'OTHERS'),
           ('finnet', 'DEALER', 'AD ONLINE', 'FINNET'),
           ('kisel', 'DEALER', 'AD ONLINE', 'KISEL'),
           ('online', 'DEALER', 'AD ONLINE', 'OTHERS '),
           ('outlet', 'OUTLET', 'AUTHORIZED DEALER', 'OUTLET'),
           ('unknown', 'OTHERS ', 'OTHERS ', 'OTHERS ')
)
SELECT ngrs_flag, upstream_name,
       if(from_dealers OR (route = 'partner' AND upper(c.report_type) IN ('DEALER', 'FISIK')),
          'TRADITIONAL', 'MODERN') AS report_group,
       coalesce(c.report_type, d.kind) AS report_type,
       coalesce(c.channel_group, d.kind) AS channel_group,
       coalesce(c.channel_category, d.category) AS channel_category,
       coalesce(c.channel_name, d.name) AS channel_name,
       row_count
FROM routed
JOIN defaults d USING (route)
LEFT JOIN latest_channel_ref c ON c.source_type_c = ngrs_flag AND c.channel_id = upstream_name
