-- uses: site_similarities
SELECT site_id,
       (row_number() OVER (PARTITION BY site_id ORDER BY round(similarity_score, 9) DESC, similar_site))::INTEGER AS rn,
       similar_site, similarity_score
FROM site_similarities
QUALIFY rn <= 5
