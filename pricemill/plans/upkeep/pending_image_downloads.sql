SELECT image_url, target_path, drug_count, count(line_no) AS failures
FROM {{plan_image_downloads}} LEFT JOIN {{download_attempts}} USING (image_url)
GROUP BY ALL
HAVING count(*) FILTER (NOT failed) = 0
