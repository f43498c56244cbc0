"""The jobs and queries; each query is a function of (spark, source folder) returning a DataFrame."""
