"""CLI jobs, one function per command.

A command's keyword arguments become its options, and its docstring becomes its help text. Tables are named
``<layer>.<table>`` and stored at ``<warehouse>/<layer>/<table>`` unless a ``location`` is given.
"""
