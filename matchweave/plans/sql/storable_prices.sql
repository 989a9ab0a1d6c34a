select * from odds_log
where price_decimal >= 1.01
    and market in ('1x2', 'over_under', 'btts', 'asian_handicap', 'double_chance', 'correct_score')
