"""Query plans: each function takes a session and a table root and returns a
DataFrame, composing the sources, operators and functions of the library."""
