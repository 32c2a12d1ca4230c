"""Pipeline stages that build an event sample from the ten vendor tables, orchestrated by :class:`EventStudy`."""

from eventpanel.sample.study import EventStudy

__all__ = ["EventStudy"]
