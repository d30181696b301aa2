"""Column expressions shared by the operators: vocabularies, time, tariffs, labels."""
