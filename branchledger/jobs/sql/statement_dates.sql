-- uses: statements
SELECT date FROM statements
