from tuneframe.cli import main

main()
