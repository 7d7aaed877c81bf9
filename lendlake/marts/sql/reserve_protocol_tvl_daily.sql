-- uses: newest_tvl
SELECT * FROM newest_tvl WHERE slug IN ('pondera-v2', 'pondera-v3', 'pondera-v4')
