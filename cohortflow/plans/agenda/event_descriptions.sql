SELECT tab, source_row,
    CASE
        WHEN tab = 'Demos' THEN concat(
            'Demo hosted by ', host, ': ', name, '. ', host, ' will show you ', description,
            '. The demo will be hosted in room 3. Difficulty: ', difficulty
        )
        WHEN tab = 'Presentations'
            THEN concat(name, ' hosted by ', host, '. ', host, ' will ', description)
        WHEN project = 'Any' THEN concat(
            'Q&A with ', host, '. ', host, ' will ', description,
            '. The session will be hosted in room 3. '
        )
        ELSE concat(
            name, ' hosted by ', host, '. If you are on the ', project, ' project, ', host,
            ' will help you ', description, '. The session will be hosted in room 3. '
        )
    END AS label
FROM agenda_rows
WHERE tab IN ('Demos', 'Presentations', 'Q&A')
