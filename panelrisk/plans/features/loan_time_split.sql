SELECT DISTINCT loan_id, reporting_month, (('0x' || md5(loan_id)[:8])::bigint % 100)::int AS bucket,
       if(bucket < 70, 'train', 'val') AS loan_group,
       CASE WHEN reporting_month > '2025-06' THEN 'test'
            WHEN bucket < 70 AND reporting_month <= '2024-06' THEN 'train'
            WHEN bucket >= 70 AND reporting_month >= '2024-07' THEN 'val'
            ELSE 'unused' END AS split
FROM loan_months
