-- uses: roommate_phrases, recipient_status, daily_agenda
SELECT user_id, slack_id, room, display_name, roommates, 'office_hours' AS notice, delivery_status,
    concat_ws(
        chr(10),
        replace([
            'Good evening, @!', 'Welcome back, @!', 'Nice to have you with us, @!',
            'Ready for tonight, @?', 'Hello again, @!', 'Glad you can make it, @!',
            'Hope the day was kind to you, @!', 'Time to get building, @!'
        ][('0x' || md5(user_id || ':2024-01-16:greeting')[:8])::BIGINT % 8 + 1], '@', display_name),
        'You are in Room ' || room || ' tonight.',
        'You will be working with ' || roommates || '.',
        '',
        (SELECT agenda FROM daily_agenda WHERE day = DATE '2024-01-16'),
        'Office hours are on today: drop in for advice on your career.',
        'Stuck on something? Ask in the help channel, and lend a hand there if you can.'
    ) AS message
FROM roommate_phrases JOIN recipient_status USING (user_id)
