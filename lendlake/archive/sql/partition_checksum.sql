SELECT day, sum(row_count)::BIGINT AS row_count, md5(string_agg(hash, '' ORDER BY bucket)) AS checksum
FROM (
    SELECT day, hash[:2] AS bucket, count(*) AS row_count, md5(string_agg(hash, '' ORDER BY hash)) AS hash
    FROM (
        SELECT timezone('UTC', fetched_at)::DATE AS day,
            md5(concat(
                snapshot_id, '|', run_id, '|', epoch_us(fetched_at), '|', chain_id, '|', market_id, '|', user_address,
                    '|',
                side, '|', supply_shares, '|', borrow_shares
            )) AS hash
        FROM position_snapshots
    )
    GROUP BY day, bucket
)
GROUP BY day
