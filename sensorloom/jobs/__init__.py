"""Jobs that write tables.

Each takes a session and the folder of the platform's tables, and returns what it wrote. By default
it handles the backlog once, in a new folder. A streaming job also takes ``RunOptions``, with which
it resumes or keeps running. A batch job takes a ``folder``, and never overwrites what is in it.
"""
