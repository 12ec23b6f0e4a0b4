-- Different bitmap offsets among each hour's visitors.
SELECT (floor(epoch_s / 3600)::BIGINT + 1) * 3600 AS window_end,
       count(DISTINCT list_reduce(
           list_transform(string_split(user_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
           lambda so_far, code: (so_far * 61 + code) % 536870912
       )) AS uv
FROM behavior_events
WHERE behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY window_end
