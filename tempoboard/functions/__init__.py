"""Column expressions for the game's rules, implemented with built-in Spark functions.

Predicates follow SQL null semantics: a null input returns null, which a filter treats as false.
"""
