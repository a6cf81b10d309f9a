-- uses: student_roster
SELECT * FROM student_roster
