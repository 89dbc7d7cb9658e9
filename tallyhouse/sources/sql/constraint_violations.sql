SELECT * FROM line_faults WHERE feed <> 'report'
