"""Everything that writes: the load and its steps, exports, publishing, auditing and training.

A named job is a function of a session, a source of tables and an ``output`` folder. Without that
folder it writes to scratch space, which makes it a trial run.
"""
