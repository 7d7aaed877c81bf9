-- uses: numbered_tvl_versions
SELECT * EXCLUDE (place, differs) FROM numbered_tvl_versions WHERE place = 1 OR differs
