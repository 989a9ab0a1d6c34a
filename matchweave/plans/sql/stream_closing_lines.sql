select * from {{closing_lines}}
