"""DuckDB views of the cleaned catalog, shared by the reports' reference SQL.

Each report module keeps, beside its code, a SQL statement that computes the
same result independently in DuckDB over the raw tables registered as views
under their names. The statements start with this prelude, which turns null
markers into nulls and expresses ratings at one decimal and in integer tenths,
exactly as the Spark code does.
"""

CLEAN_VIEWS = r"""
WITH
t AS (SELECT NULLIF(tconst, '\N') AS tconst, NULLIF(titleType, '\N') AS titleType,
             NULLIF(primaryTitle, '\N') AS primaryTitle, NULLIF(originalTitle, '\N') AS originalTitle,
             isAdult, startYear, endYear, runtimeMinutes, NULLIF(genres, '\N') AS genres
      FROM titles),
r AS (SELECT NULLIF(tconst, '\N') AS tconst,
             CAST(CAST(round(CAST(averageRating AS DOUBLE) * 10) AS BIGINT) AS DOUBLE) / 10 AS rating,
             CAST(round(CAST(averageRating AS DOUBLE) * 10) AS BIGINT) AS tenths,
             numVotes
      FROM ratings),
a AS (SELECT NULLIF(titleId, '\N') AS titleId, ordering, NULLIF(title, '\N') AS title,
             NULLIF(region, '\N') AS region, NULLIF(language, '\N') AS language,
             NULLIF(types, '\N') AS types, NULLIF(attributes, '\N') AS attributes, isOriginalTitle
      FROM akas),
c AS (SELECT NULLIF(tconst, '\N') AS tconst, NULLIF(directors, '\N') AS directors,
             NULLIF(writers, '\N') AS writers
      FROM crew),
p AS (SELECT NULLIF(tconst, '\N') AS tconst, ordering, NULLIF(nconst, '\N') AS nconst,
             NULLIF(category, '\N') AS category, NULLIF(job, '\N') AS job,
             NULLIF(characters, '\N') AS characters
      FROM principals),
n AS (SELECT NULLIF(nconst, '\N') AS nconst, NULLIF(primaryName, '\N') AS primaryName,
             birthYear, deathYear, NULLIF(primaryProfession, '\N') AS primaryProfession,
             NULLIF(knownForTitles, '\N') AS knownForTitles
      FROM people),
e AS (SELECT NULLIF(tconst, '\N') AS tconst, NULLIF(parentTconst, '\N') AS parentTconst,
             seasonNumber, episodeNumber
      FROM episodes)
"""
