SELECT row_no, sheet_id, unnest([1, 2, 3, 4]) AS slot, unnest([move1, move2, move3, move4]) AS move
FROM attendance_log
