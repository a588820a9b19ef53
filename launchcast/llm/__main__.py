"""Entry point for ``python -m launchcast.llm``, with one subcommand per corpus query."""

from launchcast import cli, llm

if __name__ == "__main__":
    cli.main(packages=[llm])
