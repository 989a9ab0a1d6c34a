select feed, source, reason, count(*) as rejected, count(*) / sum(count(*)) over (partition by feed, source) as share
from {{validated_records}}
group by feed, source, reason
qualify reason is not null
