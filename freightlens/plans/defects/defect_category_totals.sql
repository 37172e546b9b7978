-- Replies per category.
-- uses: parsed_replies
SELECT defect_category, count(*) AS n FROM parsed_replies GROUP BY ALL
