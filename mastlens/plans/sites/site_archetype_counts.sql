SELECT coalesce(archetype, '0') AS archetype, count(*) AS site_count FROM sites GROUP BY ALL
