-- Replies per category and channel.
-- uses: parsed_replies
SELECT defect_category, channel, count(*) AS n FROM parsed_replies GROUP BY ALL
