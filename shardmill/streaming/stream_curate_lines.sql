-- uses: curate_snapshot_lines
SELECT * FROM curate_snapshot_lines
