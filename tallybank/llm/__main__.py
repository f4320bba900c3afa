"""Command-line entry point for the corpus jobs."""

from tallybank import cli
from tallybank.llm import jobs

OPTIONS = {
    "input_dir": (str, "the corpus folder"),
    "output_dir": (str, "a new folder for the shards"),
    "tokenizer_file": (
        str,
        "a tokenizer definition, if not the byte-level BPE in TOKENIZER_DIR",
    ),
}

if __name__ == "__main__":
    cli.main(
        prog="tallybank.llm",
        purpose="Run a job on a corpus.",
        modules=[jobs],
        options=OPTIONS,
    )
