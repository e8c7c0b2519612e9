-- The six states with their ordinals. The first four are live.
SELECT unnest(['CURRENT', 'DPD30', 'DPD60', 'DPD90', 'DEFAULT', 'PREPAID']) AS name,
       unnest(range(6)) AS ordinal
