(row_number() OVER (ORDER BY line_no) - 1) // @ + 1 AS page_no,
((row_number() OVER (ORDER BY line_no) - 1) % @ + 1)::INT AS place_no,
count(*) OVER () AS total,
ceil(total / @)::BIGINT AS total_pages,
nullif(page_no - 1, 0) AS prev_page,
nullif(page_no, total_pages) + 1 AS next_page
