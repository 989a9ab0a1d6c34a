with hours as (
    select *, {{iso_instant}} as hour
    from (
        select *, unnest(hourly.time) as time_text, generate_subscripts(hourly.time, 1) as place from weather_payloads
    )
), chosen as (
    select *, coalesce(hourly.weather_code[place], hourly.weathercode[place]) as code
    from hours
    where hour is not null
    qualify row_number() over (
        partition by source, match_canonical_id
        order by payload_id desc, timezone('UTC', hour) != date_trunc('hour', timezone('UTC', kickoff_utc)),
            abs(epoch_us(hour) - epoch_us(kickoff_utc)), place
    ) = 1
)
select source, match_canonical_id,
    hourly.temperature_2m[place] as temp_c,
    hourly.precipitation[place] as precipitation_mm,
    hourly.wind_speed_10m[place] as wind_kph,
    hourly.relative_humidity_2m[place] as humidity_pct,
    case code
        when 0 then 'clear' when 1 then 'mostly clear' when 2 then 'partly cloudy' when 3 then 'overcast'
        when 45 then 'fog' when 48 then 'freezing fog'
        when 51 then 'light drizzle' when 53 then 'drizzle' when 55 then 'dense drizzle'
        when 61 then 'light rain' when 63 then 'rain' when 65 then 'heavy rain'
        when 71 then 'light snow' when 73 then 'snow' when 75 then 'heavy snow'
        when 80 then 'rain showers' when 81 then 'rain showers' when 82 then 'violent rain showers'
        when 95 then 'thunderstorm' when 96 then 'thunderstorm w/ hail' when 99 then 'thunderstorm w/ heavy hail'
        else 'code_' || code
    end as condition
from chosen
