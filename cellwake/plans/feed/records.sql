-- The raw rows, with their times as plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_ts)) AS received_ts
)
FROM signals
