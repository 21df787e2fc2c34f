"""The jobs over line tables read as streams of arriving files (Structured Streaming).

Every job keeps its checkpoint and output under one ``work_dir``; running it again with
the same folder resumes from the checkpoint.
"""
