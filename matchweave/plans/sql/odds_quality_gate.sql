select source, timezone('UTC', received_at)::date as received_day,
    count(*) as rows_delivered,
    count(price_decimal) as rows_checked,
    count(*) filter (price_decimal not between 1.01 and 1000) as rows_failed,
    20 * rows_failed <= rows_checked as published
from (select distinct * from odds_log)
group by source, received_day
