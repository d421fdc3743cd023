"""Read, edit, export and import the stored sector datasets.

A store has one row per index point: ``dataset``, ``entity_class``, ``entity``, ``param``, ``alternative``,
``period``, ``ts``, and ``amount`` or ``text_value``. A row with a null ``param`` only declares its entity.
"""
