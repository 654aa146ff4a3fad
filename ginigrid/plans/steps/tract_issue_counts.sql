-- uses: tract_issues
SELECT row_no, cells[1] AS e00, cells[2] AS e01, cells[3] AS e02, cells[4] AS e03, cells[5] AS e04,
       cells[6] AS e05, cells[7] AS e06, cells[8] AS e07, cells[9] AS e08, cells[10] AS e09,
       cells[11] AS e10, cells[12] AS e11, cells[13] AS e12, cells[14] AS e13, cells[15] AS e14,
       cells[16] AS e15, cells[17] AS e16
FROM tract_issues
