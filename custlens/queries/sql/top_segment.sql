SELECT * FROM {rfm_segment_summary} ORDER BY revenue DESC, segment LIMIT 1
